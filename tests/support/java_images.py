"""Wrappers around the JVM's ImageIO JPEG codec, used as an independent reference encoder and decoder."""

import numpy as np

from picmill.imaging import png


def _read_image(spark, content):
    jvm = spark._jvm
    return jvm.javax.imageio.ImageIO.read(jvm.java.io.ByteArrayInputStream(content))


def decode_jpeg(spark, content):
    image = _read_image(spark, content)
    data = np.frombuffer(image.getRaster().getDataBuffer().getData(), np.uint8)
    samples = data.reshape(image.getHeight(), image.getWidth(), -1)[..., ::-1]
    return np.broadcast_to(samples, (*samples.shape[:2], 3))


def encode_jpeg(
    spark, pixels, sampling_factors=(2, 2), restart_interval=0, progressive=False
):
    imageio = spark._jvm.javax.imageio
    image = _read_image(spark, png.encode(pixels))
    writer = imageio.ImageIO.getImageWritersByFormatName("jpeg").next()
    write_params = writer.getDefaultWriteParam()
    write_params.setProgressiveMode(int(progressive))
    metadata = writer.getDefaultImageMetadata(
        imageio.ImageTypeSpecifier(image), write_params
    )
    tree = metadata.getAsTree("javax_imageio_jpeg_image_1.0")
    luma = tree.getElementsByTagName("componentSpec").item(0)
    for name, factor in zip(("HsamplingFactor", "VsamplingFactor"), sampling_factors):
        luma.setAttribute(name, str(factor))
    if restart_interval:
        node = imageio.metadata.IIOMetadataNode("dri")
        node.setAttribute("interval", str(restart_interval))
        markers = tree.getElementsByTagName("markerSequence").item(0)
        markers.appendChild(node)
    metadata.setFromTree("javax_imageio_jpeg_image_1.0", tree)
    output = spark._jvm.java.io.ByteArrayOutputStream()
    stream = imageio.stream.MemoryCacheImageOutputStream(output)
    writer.setOutput(stream)
    writer.write(None, imageio.IIOImage(image, None, metadata), write_params)
    stream.close()
    return bytes(output.toByteArray())
